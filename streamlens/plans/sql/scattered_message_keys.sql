SELECT topic, hex(msg_key) AS key_hex, try(decode(msg_key)) AS key_text, count(*) AS partitions,
       sum(share)::BIGINT AS messages, (sum(share) - max(share))::BIGINT AS strays
FROM (SELECT topic, msg_key, partition_id, count(*) AS share
      FROM unique_messages WHERE msg_key IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY topic, msg_key
HAVING count(*) > 1
