"""Preparing text for training language models.

Each module holds one operation on a DataFrame of texts and returns a
DataFrame; ``jobs`` applies them to the stored tables.  Nothing outside this
package imports it.
"""
