"""Headline extraction from news feeds, with lexicon-based and model-based sentiment scoring."""
