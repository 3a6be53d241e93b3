"""Column expressions: text splitting, strict message parsing, epoch time, and the user-function surface."""
