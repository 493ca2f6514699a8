$typed_records
