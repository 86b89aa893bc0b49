WITH $parsed_messages
SELECT message_id, approach_no, * EXCLUDE (doc, message_id, approach_no) FROM flat
