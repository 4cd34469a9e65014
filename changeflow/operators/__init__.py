"""DataFrame-to-DataFrame operators: decoding, click binding, metrics, routing, applying changes, log images, key-value merges and distributed ordinals."""
