"""Column expressions: text, recodes and buckets, strict parsing, lists and packed keys."""
