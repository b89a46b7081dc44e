-- requires: broker_messages_checked
SELECT msg_id, kind, reason, body FROM broker_messages_checked WHERE reason IS NOT NULL
