SELECT * FROM resume_interrupted_ingest WHERE source = 'WORLD_BANK'
UNION ALL
SELECT * FROM stored_figures WHERE source != 'WORLD_BANK'
