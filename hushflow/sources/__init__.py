"""Log sources and codecs: reading keyed logs, decoding and encoding payloads."""
