SELECT count(*) AS emails_filled FROM kept_records WHERE email IS NULL
