SELECT request_id, address FROM accepted
