"""Column expressions: geometry, nutrition arithmetic, rounding and text.

Every function returns a native Spark ``Column``; none calls into Python per
row, so they stay inside generated code.
"""
