"""DataFrame operators: decoding, tagging, the consume-once matcher and its reports."""
