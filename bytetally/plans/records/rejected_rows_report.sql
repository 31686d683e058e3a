-- uses: checked_records
SELECT record_id, batch_id, 'Row ' || record_id || ': ' || array_to_string(errors, '; ') || '; ' AS message
FROM checked_records
WHERE len(errors) > 0
