"""Training-data operators over tables of documents, pages, chats and embeddings."""
