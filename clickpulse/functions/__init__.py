"""Column expressions: the wire codec, the tokenizer and small numeric helpers."""
