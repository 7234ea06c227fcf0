"""Text corpus preprocessing for language model training.

Documents have `doc_id` and `text` columns; web pages have `page_id`, `url` and `html`. Each
operator reads only its required columns and returns a new DataFrame, so extra input columns never
cause name collisions or appear in the output.
"""
