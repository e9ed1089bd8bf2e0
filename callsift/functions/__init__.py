"""Column builders: native Spark expressions over transcript and answer text."""
