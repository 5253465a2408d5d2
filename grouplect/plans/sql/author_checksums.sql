-- uses: author_groups
-- CRC-32 of the UTF-8 id, one bit at a time, starting from each byte's lowest.
SELECT
    user_id,
    xor(4294967295, list_reduce(
        [bits[i // 8 * 8 + 8 - i % 8]::BIGINT FOR i IN range(length(bits))],
        lambda crc, bit_value: xor(crc >> 1, xor(crc & 1, bit_value) * 3988292384),
        4294967295
    )) AS checksum
FROM (SELECT user_id, bin(user_id) AS bits FROM author_groups)
