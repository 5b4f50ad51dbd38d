"""The migration fed by Structured Streaming: receipts and stock-sheet lines as they arrive."""
