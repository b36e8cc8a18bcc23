"""Readers for raw exchange files and vocabulary releases."""
