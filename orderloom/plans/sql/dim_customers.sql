-- The customer dimension.
SELECT * REPLACE (
    coalesce(email, 'unknown@domain.com') AS email,
    regexp_replace(phone, '\P{Nd}', '', 'g') AS phone
)
FROM kept_records
