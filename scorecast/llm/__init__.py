"""Operators that prepare text corpora for training language models.

Each module holds one operator with its query over the stored tables. Nothing outside this
package imports it.
"""
