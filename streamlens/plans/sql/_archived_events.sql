SELECT * REPLACE (make_timestamp(epoch_us(event_ts)) AS event_ts,
                  make_timestamp(epoch_us(received_at)) AS received_at),
       regexp_extract(page_url, '^[^?#]*') AS page_path
FROM click_archive
