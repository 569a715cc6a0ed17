"""Text preprocessing for language-model training: filtering, deduplication, scoring and packing.

Document operators read the columns ``doc_id`` (an integer) and ``text``. Those that return the
input columns overwrite any that share a name with an output column and pass the rest through.
Nothing else in the library depends on this package.
"""
