"""Reading the input tables and the engine's own store, and writing the store."""
