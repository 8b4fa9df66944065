"""Text corpus preparation for language model training: extract, filter, mix and pack.

Documents have the columns ``doc_id`` and ``text``, and web pages ``page_id``, ``url`` and ``html``.
The rest of the library does not depend on this package.
"""
