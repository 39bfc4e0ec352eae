SELECT * FROM {item_summary}
