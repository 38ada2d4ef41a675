"""DataFrame jobs over runs, outputs, diagnostics, the incoming feed and the store."""
