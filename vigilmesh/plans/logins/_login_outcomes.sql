SELECT
    *,
    lower(regexp_replace(success, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS answer,
    CASE answer WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END::BIGINT AS outcome
FROM auth_logs
