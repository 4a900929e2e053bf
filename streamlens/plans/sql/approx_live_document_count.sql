SELECT as_of_date, count(*) AS records, count(DISTINCT email) AS approx_documents
FROM (SELECT DISTINCT broker_ts::DATE AS as_of_date FROM topic_records WHERE email <> '')
JOIN topic_records ON broker_ts::DATE <= as_of_date AND email <> ''
GROUP BY 1
