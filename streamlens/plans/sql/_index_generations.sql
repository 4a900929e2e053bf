SELECT * REPLACE (make_timestamp(epoch_us(indexed_at)) AS indexed_at)
FROM profile_documents
WHERE starts_with(index_name, 'profiles')
