SELECT request_id, args || '!' AS result FROM request_log WHERE kind = 'echo'
