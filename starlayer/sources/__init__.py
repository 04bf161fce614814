"""Extract readers and the layered warehouse storage."""
