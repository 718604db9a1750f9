"""Named reports, audits and jobs.  Each takes DataFrames and returns a DataFrame; the
``*_from_dir`` variants read the stored tables from a folder first."""
