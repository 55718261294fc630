"""Scalar column expressions: payload decoding, feed parsing, time and line text."""
