-- uses: checked_records
SELECT record_id, len(errors) = 0 AS is_valid, errors[1] AS first_error, errors
FROM checked_records
