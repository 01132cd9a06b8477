"""Layer layouts and jobs, SQL forms, batch incremental jobs and runnable jobs over a folder."""
