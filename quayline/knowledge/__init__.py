"""Knowledge base: chunking, embeddings, retrieval, retrieval evaluation and note search."""
