"""Text corpus preprocessing for language model training.

Operators take a DataFrame of either *documents* (``doc_id``, ``text``) or web *pages*
(``page_id``, ``url``, ``html``). Nothing else in the library depends on this package.
"""
