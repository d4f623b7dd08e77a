"""Operators over DataFrames: row picks, rules, parsers, fills and samplers."""
