"""Operators that turn a raw text corpus into training data for a language model.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with each
task, so executors need only NumPy, PyArrow, xxhash and tokenizers.
"""

from isotherm.session import register_pickle_by_value

register_pickle_by_value(__name__)
