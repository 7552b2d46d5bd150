SELECT record_id, label, (record_id % 16 + 16) % 16 AS bucket FROM class_records
