SELECT * EXCLUDE (updated_at) FROM $customer_snapshot_merge
