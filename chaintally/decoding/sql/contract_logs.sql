SELECT * FROM rpc_logs WHERE lower(address) = '0x70c3e5a1b94d2f6088ac51de7b3f90c4d2a6e817'
