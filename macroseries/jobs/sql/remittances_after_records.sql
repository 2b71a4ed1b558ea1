-- The merged remittance table. Its mart doesn't look at ids.
SELECT *, NULL::BIGINT AS id FROM upsert_remittances
