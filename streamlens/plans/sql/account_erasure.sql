WITH addresses AS (
  SELECT lower(trim(email, ' ')) AS address FROM user_accounts
  GROUP BY 1 HAVING bool_and(is_bot IS TRUE)
),
stored AS (
  SELECT 'lake' AS store, received_at::DATE::VARCHAR AS section, user_id, NULL::VARCHAR AS email
  FROM archived_events
  UNION ALL
  SELECT 'snapshots', make_timestamp(epoch_us(processed_at))::DATE::VARCHAR, user_id, NULL
  FROM click_snapshots
  UNION ALL
  SELECT 'profiles', index_name, NULL, lower(trim(email, ' ')) FROM profile_documents
)
SELECT store, section, count(*) AS rows_before, count(*) FILTER (is_erased) AS erased,
       rows_before - erased AS rows_after
FROM (SELECT *, user_id IN (SELECT user_id FROM user_accounts WHERE is_bot)
                OR email <> '' AND email IN (SELECT address FROM addresses) AS is_erased
      FROM stored)
GROUP BY 1, 2
