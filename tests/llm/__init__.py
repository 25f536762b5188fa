"""Tests for the corpus operators. All test texts, pages and vectors are synthetic."""
