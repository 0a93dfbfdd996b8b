SELECT *, count(*) OVER (PARTITION BY identity_id) AS identity_size FROM identities
