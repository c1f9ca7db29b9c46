"""DataFrame -> DataFrame building blocks. No I/O happens here."""
