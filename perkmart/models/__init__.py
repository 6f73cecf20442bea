"""Models trained on the voucher tables. Each is fitted by distributed aggregation."""
