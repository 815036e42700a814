SELECT dispatch_id, order_id, unnest(transports, recursive := true) FROM dispatch_notes
