"""Composable DataFrame -> DataFrame building blocks."""
