"""Scalar column expressions: parsing, identities, text matching, categories.

Every function returns a native ``Column`` so the work stays inside
whole-stage code generation; none of them needs a Python UDF.
"""
