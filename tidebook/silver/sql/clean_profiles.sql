SELECT
    profile_id, upper(trim(ticker, ' ')) AS ticker, issuer_name, valid_from,
    coalesce(nullif(trim(sector, ' '), ''), 'Unknown') AS sector,
    coalesce(nullif(trim(industry, ' '), ''), 'Unknown') AS industry
FROM security_profiles
WHERE ticker IS NOT NULL
