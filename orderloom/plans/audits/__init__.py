"""Data-quality audits of the raw tables. Issues are returned as results and never fail a job."""
