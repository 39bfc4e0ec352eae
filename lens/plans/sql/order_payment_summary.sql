SELECT * FROM {payment_summary}
