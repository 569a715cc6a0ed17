"""Column expressions for strings, numbers, monetary amounts, calendar keys and date formats."""
