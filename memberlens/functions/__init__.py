"""Column expressions: validity dates and text clean-up."""
