-- uses: checked_records
SELECT * EXCLUDE (record_id, batch_id, errors)
FROM checked_records
WHERE batch_id NOT IN (SELECT batch_id FROM checked_records WHERE len(errors) > 0)
