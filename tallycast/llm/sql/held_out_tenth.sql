-- Whether the CRC-32 of a document's id, written as text, is divisible by ten.
SELECT doc_id,
       xor(4294967295, list_reduce(
           flatten([[(ascii(digit)::BIGINT >> place) & 1 FOR place IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
           lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384),
           4294967295)) % 10 = 0 AS held_out
FROM documents
