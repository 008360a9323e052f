"""Tests for the text corpus preparation operators."""
