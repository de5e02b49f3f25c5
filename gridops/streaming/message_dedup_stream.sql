-- uses: bus_documents
SELECT topic, document ->> if(topic = 'meter', 'messageId', 'EventID') AS message_id, bus_offset, enqueued_time,
       partition_key
FROM bus_documents
WHERE topic IN ('meter', 'vehicle') AND message_id <> ''
QUALIFY row_number() OVER (PARTITION BY topic, message_id ORDER BY enqueued_time, bus_offset) = 1
