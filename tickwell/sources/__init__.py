"""Reading and writing tables, and turning raw responses into typed rows."""
