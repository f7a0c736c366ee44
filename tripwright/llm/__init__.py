"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and, at its end, the
job that applies it to the tables of a data folder. Nothing else in the
package imports this one.
"""
