"""Column expressions: identifier rules, postcode and town rules, safe numeric and UTC helpers."""
