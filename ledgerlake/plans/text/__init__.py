"""Text processing for LLM fraud decisions and customer order comments."""
