"""Text corpus preprocessing for language model training.

The operators accept any DataFrame with an integer `doc_id` and a string `text` column. Both are
nullable, and ids need not be unique. Columns added by an operator overwrite existing columns of
the same name. All other columns pass through, regardless of name.
"""
