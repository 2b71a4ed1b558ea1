"""DataFrame operators shared across jobs, designed to tolerate heavily skewed keys."""
