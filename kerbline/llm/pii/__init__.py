"""PII detection in text, using strict patterns plus a trained tagger for values they miss."""
